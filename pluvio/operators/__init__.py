"""DataFrame -> DataFrame operators: hourly and daily roll-ups, station audits,
loading rules, data-quality rules, estimates and models."""
