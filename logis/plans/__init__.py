"""Landing, cleaning and analysis jobs, one module per dataset.

Functions here take and return DataFrames; reading the raw tables and writing outputs is done
by ``logis.jobs``.
"""
