"""DataFrame -> DataFrame operators for keyed event analytics."""
