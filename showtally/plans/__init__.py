"""Ready-made queries: functions of a session and the folder of raw tables that return a DataFrame.

A query that runs a job replays the feed's latest days through it and returns what was stored. It writes to
``target`` if one is given, and otherwise to a new location in the shared scratch folder.

Where SQL can state a query's result, a file of the same name beside it does so, and the tests compare the two.
"""
