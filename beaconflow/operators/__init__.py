"""DataFrame -> DataFrame transformations of the clickstream jobs."""
