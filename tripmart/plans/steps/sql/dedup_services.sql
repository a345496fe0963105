-- The known services.
-- uses: known_service_list
SELECT * FROM known_service_list
