SELECT service_id, service_date FROM service_days
