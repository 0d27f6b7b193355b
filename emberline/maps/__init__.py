"""Map layers: classified choropleths, heat maps, county adjacency and vector tiles."""
