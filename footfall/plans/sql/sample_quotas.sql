SELECT * FROM quotas
