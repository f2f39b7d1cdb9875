"""DataFrame operators over fixes, tracks and stays.

Each operator takes and returns a DataFrame, so they compose with
``DataFrame.transform`` and stay lazy until the caller acts.
"""
