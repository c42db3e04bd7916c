"""Models of delivery risk, customer behaviour and demand."""
