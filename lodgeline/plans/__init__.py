"""The hotel jobs. Every public job function takes (spark, root), reads the input tables below
root and returns a DataFrame; the pipeline in model.py writes the whole model."""
