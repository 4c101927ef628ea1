"""lodgeline: turn a dirty flat hotel-booking extract into a checked dimensional model on Spark.

Layers:
  functions  column expressions (text folding, numeric text, names, dates)
  sources    readers for the extract, CSV export lines and the country lookup; table sinks
  operators  generic DataFrame operators (dense ids, dimensions, lookups, audits, profiles)
  plans      the hotel jobs composed from the operators, one function per job
  streaming  Structured Streaming jobs that keep staging, counts and the model current
"""

__version__ = "0.1.0"
