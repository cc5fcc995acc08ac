-- with: uploads, registration
SELECT sha256, delivery_id, action, file_id FROM planned
