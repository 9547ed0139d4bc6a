"""Low-cost approximate aggregations using bounded-size sketches."""
