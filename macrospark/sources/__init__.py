"""Inputs: table readers, source requests, the HTTP fetch, response checks and
JSON flattening."""
