"""DataFrame -> DataFrame building blocks of the forecasting and replenishment jobs."""
