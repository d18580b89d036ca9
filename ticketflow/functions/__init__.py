"""Column expressions: text cleaning and strict reading of model replies."""
