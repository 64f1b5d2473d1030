"""alpenglow: PySpark operators for country-by-edition panel analytics.

The library turns raw winter-games inputs (athlete result rows, stored statistics-API
pages, stored encyclopedia pages, a monthly snowfall grid and country outlines) into one
country-by-edition master table, then fits regression and classification models, builds a
nearest-neighbour similarity graph with its centralities and communities, and prepares
choropleth-ready map tables.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans"]
