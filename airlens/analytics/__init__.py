"""Reports on the gold table and its upstream sources, implemented as DataFrame transformations.

Unless a report says otherwise, a negative concentration is a failed reading and is treated as null.
"""
