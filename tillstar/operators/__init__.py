"""Generic DataFrame operators for dimensional modelling, with no retail-specific logic."""
