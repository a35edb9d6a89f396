"""Analytics on device telemetry reported by collectors at customer sites."""
