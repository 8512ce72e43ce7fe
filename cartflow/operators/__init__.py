"""DataFrame -> DataFrame operators of the order job and its reports."""
