"""Management reports. Each report takes `Records`, so it can run on a feed or on a warehouse."""
