"""Parquet tables on the cluster's shared file system that remain readable if a job is interrupted."""
