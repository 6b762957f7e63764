"""Table schemas, loaders and the request-log reader."""
