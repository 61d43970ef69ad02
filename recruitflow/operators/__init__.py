"""DataFrame -> DataFrame operators. They take keys, actions and columns as
parameters and are shared by batch jobs and streaming micro-batches."""
