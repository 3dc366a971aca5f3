"""faultline: equipment-failure analytics on Spark.

Reads ordered sensor readings, derives look-ahead failure labels and rolling,
row-wise and median/percentile features, trains and tunes class-weighted
logistic regression, scores new readings and reports classifier quality, all
as DataFrame jobs that partition and shuffle on Spark.
"""

SENSORS = (
    "temperature_c",
    "pressure_bar",
    "vibration_x",
    "vibration_y",
    "vibration_z",
    "flow_m3h",
)

# The seven model inputs, in the order the classifier consumes them.
FEATURES = ("total", "mean4", "n_high", "peak", "std3", "dev_group", "dev_global")
