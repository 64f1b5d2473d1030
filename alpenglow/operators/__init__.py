"""DataFrame -> DataFrame operators of the panel study."""
