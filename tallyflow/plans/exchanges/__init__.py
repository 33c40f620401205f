"""Exchange jobs that route each message to the queues bound to its routing key."""
