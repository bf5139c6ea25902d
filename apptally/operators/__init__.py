"""DataFrame transformations that build the daily table from catalogs and pages."""
