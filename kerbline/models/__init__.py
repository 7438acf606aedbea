"""The incident model as DataFrame transformations: records, the log, current state and marts."""
