"""Models trained on fleet-wide data. Only a small set of model parameters is collected to the driver."""
