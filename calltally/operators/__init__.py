"""DataFrame -> DataFrame operators. They compose with ``df.transform``."""
