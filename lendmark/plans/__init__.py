"""Jobs: functions of a session and an input folder that connect sources, operators and tables.

Every job returns its result as a DataFrame. One that publishes tables takes a ``warehouse`` folder,
and one that reads landed files takes an optional ``store`` of real files.
"""
