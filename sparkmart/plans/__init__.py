"""The model catalog, and the jobs that compute models or build them into a warehouse."""
