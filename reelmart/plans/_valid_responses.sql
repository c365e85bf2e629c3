SELECT response_id, request_key, fetched_at, body FROM {{_classified_responses}} WHERE outcome = 'valid'
