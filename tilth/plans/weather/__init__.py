"""Call the weather service, parse its replies, and join them to farms and readings."""
