"""Where data comes from: the stored tables, the raw landing zone and the weather service."""
