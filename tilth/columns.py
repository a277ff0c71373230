"""Column names and keys shared by all layers."""

NUTRIENT_COLUMNS = ("n", "p", "k")
SOIL_COLUMNS = ("n", "p", "k", "ph")
CLIMATE_COLUMNS = ("temperature", "humidity")
MEASURES = ("n", "p", "k", "temperature", "humidity", "ph", "rainfall")

# A plot is one crop on one farm.
PLOT_KEY = ("farm_id", "label")
PLOT_DAY_KEY = ("farm_id", "label", "date")
DAILY_KEY = ("farm_id", "region", "label", "date")
CELL_KEY = ("cell_lat", "cell_lon")

# Output column name for the average of each measure.
AVG_COLUMN_BY_MEASURE = {
    "temperature": "avg_temp",
    "humidity": "avg_humidity",
    "ph": "avg_ph",
    "n": "avg_n",
    "p": "avg_p",
    "k": "avg_k",
    "rainfall": "avg_rainfall",
}
