"""DataFrame -> DataFrame building blocks.  Each is a declarative plan fragment; none collects."""
