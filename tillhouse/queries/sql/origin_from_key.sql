-- with: uploads
SELECT delivery_id, original_name, origem FROM uploads
