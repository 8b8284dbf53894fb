"""DataFrame -> DataFrame transformations over reports, calls and graphs."""
