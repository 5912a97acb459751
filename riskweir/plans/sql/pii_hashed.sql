SELECT receipt_id, ${hashed_event_fields}, enqueued_time FROM payments
