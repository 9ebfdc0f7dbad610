"""Transport: last-mile and food delivery, ride hailing, battery swaps and aircraft maintenance."""
