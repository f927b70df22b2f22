"""Generic DataFrame transformations that are independent of the catalog.

All operators assume heavy skew: a single key or duplicated row may account for a third of the
input. Rows are pre-aggregated within each task before being shuffled on such a key, and window
functions run only over aggregated data.
"""
