"""DataFrame-to-DataFrame operators. They are independent of storage paths and chain with `DataFrame.transform`."""
