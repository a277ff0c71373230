"""Medallion layer jobs: sample files to bronze, bronze to silver, silver to gold."""
