SELECT r.*, u.name, u.email, u.quota FROM telemetry_archive r JOIN user_metadata u ON r.id = u.id
