"""Catalog reports, implemented as DataFrame transformations.

Parameter names indicate the required preprocessing: `titles` is the output of
`operators.cleaning.clean_text`, and `dated` has also been through `plans.catalog.get_dated_shows`.
A "show" is a row whose type is exactly `Movie` or `TV Show`. Unless documented otherwise, reports
do not deduplicate rows, and they compare strings by code point.
"""
