"""Ready-made queries: functions of a session and the folder that holds the tracker's tables.

They bind the plans and jobs to the settings in :mod:`ticketloom.queries.demo`. Those that store
something do so in a new place in the shared folder and return what they stored. Beside each query
stands its definition in plain SQL (DuckDB dialect), which the tests compare it with.
"""
