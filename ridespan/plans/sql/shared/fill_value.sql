mode(passenger_count ORDER BY passenger_count)
