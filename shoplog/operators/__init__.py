"""DataFrame -> DataFrame transformations; they chain with ``DataFrame.transform``."""
