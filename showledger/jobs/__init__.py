"""Batch jobs that take raw input and an output location, and return the datasets they write.

Each job writes only to fixed subdirectories of the output location. A rerun overwrites them,
whether or not the previous run completed.
"""
