"""Prompt templates and an offline rule-based model."""

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from tilth.functions.numbers import format_one_decimal
from tilth.functions.text import render

# Serialize the offline model into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prompt context template for a single plot.
CONTEXT_TEMPLATE = """\
CONTEXT FOR AI AGRONOMIST:
Farm ID: {farm_id}
Crop: {label}
Region: {region}
HISTORICAL AVERAGES (Last 20 Days):
- Temp: {avg_temp}°C
- Soil pH: {avg_ph}
LIVE DATA:
- Current Temp: {temp_text}°C
- Conditions: {description}
- Humidity: {humidity_text}%"""

# Variant used when only the plot's latest reading is available.
STATUS_CONTEXT_TEMPLATE = CONTEXT_TEMPLATE.replace(
    "HISTORICAL AVERAGES (Last 20 Days)", "LATEST READING"
)

PROMPT_PREFIX = """\
Advise this farmer as an agronomist would. Answer with three short, actionable bullet points on what to do \
about the soil pH and about the current temperature versus its history.

"""

SAFE_PH_RANGE = (5.5, 7.5)
TEMP_DIFF_THRESHOLD = 3.0


def build_history_context() -> Column:
    """Build the prompt context from a plot's history and weather, or null if the row has no plot."""
    context = render(
        CONTEXT_TEMPLATE,
        avg_temp=format_one_decimal("avg_temp"),
        avg_ph=format_one_decimal("avg_ph"),
    )
    return when(col("label").isNotNull(), context)


def build_status_context() -> Column:
    """Build the prompt context from a status table row enriched with weather."""
    return render(
        STATUS_CONTEXT_TEMPLATE, avg_temp=col("temperature"), avg_ph=col("ph")
    )


def build_prompt(context: Column) -> Column:
    return concat(lit(PROMPT_PREFIX), context)


def rule_of_thumb(prompt: str) -> str:
    """Generate three bullet points of rule-based advice, for runs without access to a language model."""
    ph, baseline_temp, current_temp = (
        _parse_prompt_value(prompt, field_name)
        for field_name in ("Soil pH", "Temp", "Current Temp")
    )
    if ph is None:
        soil_advice = "Take a soil sample: the pH is unknown."
    elif ph < SAFE_PH_RANGE[0]:
        soil_advice = f"Spread lime: at pH {ph} the soil is too acid."
    elif ph > SAFE_PH_RANGE[1]:
        soil_advice = (
            f"Work in sulphur or compost: at pH {ph} the soil is too alkaline."
        )
    else:
        soil_advice = f"Leave the soil as it is: pH {ph} suits most crops."
    if baseline_temp is None or current_temp is None:
        watering_advice = (
            "Water by the look of the crop: there is no temperature to compare."
        )
    elif abs(current_temp - baseline_temp) < TEMP_DIFF_THRESHOLD:
        watering_advice = (
            "Keep watering as before: the temperature is close to its average."
        )
    elif current_temp > baseline_temp:
        watering_advice = f"Water more, and early in the day: it is {current_temp - baseline_temp:.1f}°C warmer than usual."
    else:
        watering_advice = (
            f"Water less: it is {baseline_temp - current_temp:.1f}°C cooler than usual."
        )
    return f"- {soil_advice}\n- {watering_advice}\n- Compare pH and temperature with their averages again in a week."


def _parse_prompt_value(prompt: str, field_name: str) -> float | None:
    match = re.search(
        rf"^- {field_name}: (-?\d+(\.\d+)?([eE][+-]?\d+)?)", prompt, re.MULTILINE
    )
    return float(match[1]) if match else None
