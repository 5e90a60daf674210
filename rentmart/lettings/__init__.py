"""Property reports: rents, occupancy, vacancies, tenancy lengths and utilities."""
