"""Readers and writers: source tables, CSV, JDBC and the artifact stores."""
