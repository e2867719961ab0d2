"""DataFrame-to-DataFrame transformations.

``actions``, ``sessions``, ``tasks``, ``cohorts``, ``distribution``, ``sampling`` and ``categories`` are the steps of
session analysis. ``joins``, ``ranking``, ``sequences``, ``pairs`` and ``patterns`` are general-purpose operators that
handle data skew, where a single session, account or basket makes up a large share of the log.
"""
