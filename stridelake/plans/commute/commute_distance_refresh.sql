SELECT id_employee, lat, lng, km FROM {{employee_commutes}}
