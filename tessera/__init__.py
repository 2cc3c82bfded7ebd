"""tessera: zonal raster analytics on Spark.

Summarises satellite rasters stored as pixel tables over polygon zones:
seasonal land-surface temperature, tree-canopy area, built-up surface and
the epoch of urbanisation, plus amenity supply-and-demand operators.
Everything is expressed with the DataFrame API so that Catalyst plans the
work and Spark distributes it.
"""

__version__ = "0.1.0"
