"""starhouse: a Spark-native dimensional warehouse for a college-access nonprofit.

Raw text feeds (donors, gifts, staff, timesheets, students) are staged with lineage,
folded batch by batch into a star schema with stable surrogate keys and a fiscal
calendar, checked by a data-quality battery, served as reporting views, and used to
train, select and apply a dropout-risk model. Everything runs as DataFrame jobs.
"""

__version__ = "0.1.0"
