"""DataFrame -> DataFrame operators of the listing layers."""
