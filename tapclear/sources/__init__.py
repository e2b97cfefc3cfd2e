"""Typed readers and writers for the settlement tables and the printed documents."""
