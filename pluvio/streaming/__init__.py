"""Structured Streaming: landing-zone and API loads per micro-batch, and incrementally
maintained hourly, daily and latest-reading tables."""
