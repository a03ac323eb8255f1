"""The star schema: deduplicated staging views, the zone dimension and the trip fact table."""
