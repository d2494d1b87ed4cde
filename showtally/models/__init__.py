"""Iterative and learned models. Fitting triggers Spark jobs and stores intermediate results in the shared folder."""
