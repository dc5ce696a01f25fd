"""Payment pipeline: landing files through bronze, silver and gold to downstream consumers."""
