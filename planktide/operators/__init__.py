"""DataFrame -> DataFrame operators that the survey jobs are composed of."""
