SELECT tide_order, datahora, am FROM tide_hours
