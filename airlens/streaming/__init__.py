"""Tables maintained incrementally from streams.

Corrections can arrive arbitrarily late, so a watermark could never evict Spark's streaming state. State is
therefore stored in tables, to which each micro-batch only appends its own rows. Every update is idempotent
and independent of arrival order, so replaying a batch after a restart is safe.
"""
