"""Sequential pure-Python reference implementation of the business rules, for testing batch jobs."""

import json
import re
from datetime import timedelta
from decimal import Decimal
from types import SimpleNamespace

from carebill.schema import TABLES_AND_FEEDS

INVALID = object()


class RequestRejected(Exception):
    pass


def reject_if(condition, reason):
    if condition:
        raise RequestRejected(reason)


def integer(value, bits):
    if value is None:
        return None
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+ *", value):
        value = int(value)
    limit = 2 ** (bits - 1)
    return value if type(value) is int and -limit <= value < limit else INVALID


def parse_payload_elements(payload):
    """Return ``(procedure_id, quantity)`` pairs, or None if the payload is not a JSON array."""
    try:
        parsed = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, list):
        return None
    objects = [element if isinstance(element, dict) else {} for element in parsed]
    pairs = [
        (integer(o.get("procedure_id"), 64), integer(o.get("quantity"), 32))
        for o in objects
    ]
    return [
        (procedure_id, 1 if quantity is None else quantity)
        for procedure_id, quantity in pairs
    ]


def slots_after(timestamp):
    slot = timestamp.replace(
        minute=timestamp.minute // 30 * 30, second=0, microsecond=0
    )
    while True:
        slot += timedelta(minutes=30)
        if slot.weekday() < 5 and 7 <= slot.hour < 19:
            yield slot


class ReferenceModel:
    """In-memory model that stores each table and feed as a dict of rows by primary key."""

    def __init__(self, rows, now):
        self.now = now
        for name in TABLES_AND_FEEDS:
            setattr(self, name, {})
            for row in sorted(rows.get(name, []), key=lambda row: row[0]):
                self.put(name, *row)
        self.last_ids = {
            name: max(getattr(self, name), default=1) for name in TABLES_AND_FEEDS
        }

    def put(self, name, *values):
        key = values[0] if TABLES_AND_FEEDS[name].id_column else values[:2]
        row = SimpleNamespace(
            **dict(zip(TABLES_AND_FEEDS[name].columns, values, strict=True))
        )
        getattr(self, name)[key] = row
        return key

    def add(self, name, *values):
        self.last_ids[name] += 1
        return self.put(name, self.last_ids[name], *values)

    def rows(self, name):
        return [tuple(vars(row).values()) for row in getattr(self, name).values()]

    def statements(self, *action_type):
        return {
            k: a
            for k, a in self.staff_actions.items()
            if (a.privilege, a.object_name) == action_type
        }

    def run(self, handler, requests):
        """Process the requests in order and return ``(request_id, reason)`` for each."""
        outcomes = []
        for request_id, request in requests.items():
            try:
                handler(request)
                outcomes.append((request_id, None))
            except RequestRejected as rejection:
                outcomes.append((request_id, str(rejection)))
        return outcomes

    def held_slots(self):
        appointments = self.appointments.values()
        return {
            (a.doctor_id, a.starts_at) for a in appointments if a.status == "SCHEDULED"
        }

    def is_billed(self, appointment_id):
        return any(
            item.appointment_id == appointment_id
            for item in self.invoice_items.values()
        )

    def resum(self, invoice_id):
        items = [
            item
            for item in self.invoice_items.values()
            if item.invoice_id == invoice_id
        ]
        self.invoices[invoice_id].total = sum(item.amount or 0 for item in items)

    def book(self, request):
        patient_id = request.patient_id
        doctor_id = request.doctor_id
        starts_at = request.starts_at
        reject_if(None in (patient_id, doctor_id, starts_at), "MISSING_ARGUMENT")
        reject_if(patient_id not in self.patients, "UNKNOWN_PATIENT")
        reject_if(doctor_id not in self.doctors, "UNKNOWN_DOCTOR")
        reject_if(starts_at <= self.now, "NOT_IN_FUTURE")
        reject_if(starts_at.weekday() > 4, "WEEKEND")
        reject_if(not 7 <= starts_at.hour < 19, "OUTSIDE_HOURS")
        reject_if(starts_at.minute % 30, "OFF_GRID")
        reject_if((doctor_id, starts_at) in self.held_slots(), "SLOT_TAKEN")
        return self.add(
            "appointments", patient_id, doctor_id, starts_at, "SCHEDULED", request.note
        )

    def offers(self):
        """Yield ``(request_id, offered_at)`` for each booking request rejected as SLOT_TAKEN."""
        outcomes = self.run(self.book, self.booking_requests)
        booked_slots = self.held_slots()
        for request in (
            self.booking_requests[k] for k, reason in outcomes if reason == "SLOT_TAKEN"
        ):
            doctor_id = request.doctor_id
            slot = next(
                s
                for s in slots_after(request.starts_at)
                if (doctor_id, s) not in booked_slots
            )
            booked_slots.add((doctor_id, slot))
            yield request.request_id, slot

    def payer(self, appointment):
        coverages = [
            coverage
            for coverage in self.coverages.values()
            if appointment.patient_id is not None
            and coverage.patient_id == appointment.patient_id
            and coverage.insurer_id in self.insurers
        ]
        with_expiry = [c for c in coverages if c.valid_until and appointment.starts_at]
        with_expiry = [
            c for c in with_expiry if c.valid_until >= appointment.starts_at.date()
        ]
        with_expiry.sort(key=lambda c: c.valid_until, reverse=True)
        valid_coverages = with_expiry + [c for c in coverages if not c.valid_until]
        reject_if(not valid_coverages, "NO_VALID_COVERAGE")
        return valid_coverages[0].insurer_id

    def price(self, elements):
        amount = 0
        for procedure_id, quantity in elements:
            reject_if(INVALID in (procedure_id, quantity), "INVALID_INTEGER")
            reject_if(procedure_id is None, "MISSING_PROCEDURE_ID")
            reject_if(quantity < 1, "INVALID_QUANTITY")
            price = getattr(self.price_list.get(procedure_id), "price", None)
            reject_if(price is None, "UNKNOWN_PROCEDURE")
            amount += price * quantity
            reject_if(abs(amount) > Decimal("99999999.99"), "AMOUNT_OVERFLOW")
        reject_if(amount < 0, "NEGATIVE_AMOUNT")
        return amount

    def invoice_of(self, insurer_id):
        month = f"{self.now:%Y-%m}"
        pending_ids = [
            invoice_id
            for invoice_id, row in self.invoices.items()
            if (row.insurer_id, row.status, str(row.issued_on)[:7])
            == (insurer_id, "PENDING", month)
        ]
        return max(
            pending_ids
            or [self.add("invoices", insurer_id, self.now.date(), 0, "PENDING")]
        )

    def bill(self, request):
        appointment_id = request.appointment_id
        elements = parse_payload_elements(request.payload)
        appointment = self.appointments.get(appointment_id)
        reject_if(appointment_id is None, "MISSING_ARGUMENT")
        reject_if(
            appointment is None or appointment.status is None, "APPOINTMENT_NOT_FOUND"
        )
        reject_if(appointment.status == "COMPLETED", "ALREADY_COMPLETED")
        reject_if(appointment.status == "CANCELLED", "APPOINTMENT_CANCELLED")
        reject_if(self.is_billed(appointment_id), "ALREADY_BILLED")
        reject_if(elements is None, "PAYLOAD_NOT_ARRAY")
        reject_if(not elements, "PAYLOAD_EMPTY")
        reject_if(len(elements) > 3, "TOO_MANY_PROCEDURES")
        insurer_id = self.payer(appointment)
        amount = self.price(elements)
        appointment.status = "COMPLETED"
        for line in elements:
            self.put("appointment_procedures", appointment_id, *line)
        return self.charge(self.invoice_of(insurer_id), appointment_id, amount)

    def admit(self, item):
        appointment = self.appointments.get(item.appointment_id)
        reject_if(
            appointment is None or appointment.status != "COMPLETED", "NOT_COMPLETED"
        )
        reject_if(
            None in (item.invoice_id, item.amount) or item.amount < 0, "INVALID_ITEM"
        )
        reject_if(self.is_billed(item.appointment_id), "ALREADY_BILLED")
        reject_if(item.invoice_id not in self.invoices, "UNKNOWN_INVOICE")
        return self.charge(item.invoice_id, item.appointment_id, item.amount)

    def charge(self, invoice_id, appointment_id, amount):
        item_id = self.add("invoice_items", invoice_id, appointment_id, amount)
        self.resum(invoice_id)
        return item_id

    def delete(self, request):
        appointment_id = request.appointment_id
        if appointment_id in self.appointments:
            reject_if(
                self.appointments[appointment_id].status == "COMPLETED", "PROTECTED"
            )
            has_lines = any(
                line[0] == appointment_id for line in self.appointment_procedures
            )
            reject_if(has_lines or self.is_billed(appointment_id), "REFERENCED")
            del self.appointments[appointment_id]

    def set_status(self, update):
        appointment = self.appointments.get(update.appointment_id)
        reject_if(appointment is None, "NOT_FOUND")
        reject_if(
            update.status not in (None, "SCHEDULED", "COMPLETED", "CANCELLED"),
            "INVALID",
        )
        slot = appointment.doctor_id, appointment.starts_at
        if update.status == "SCHEDULED" != appointment.status and None not in slot:
            reject_if(slot in self.held_slots(), "SLOT_TAKEN")
        appointment.status = update.status

    def settle(self, update):
        reject_if(update.invoice_id not in self.invoices, "NOT_FOUND")
        reject_if(
            update.status not in (None, "PENDING", "PAID", "CANCELLED"), "INVALID"
        )
        self.invoices[update.invoice_id].status = update.status

    def open_invoice(self, request):
        defaults = {"issued_on": self.now.date(), "amount": 0, "status": "PENDING"}
        values = [
            defaults[col] if col in (request.omitted or ()) else vars(request)[col]
            for col in defaults
        ]
        reject_if(request.insurer_id not in self.insurers, "INVALID")
        reject_if(values[-1] not in (None, "PENDING", "PAID", "CANCELLED"), "INVALID")
        return self.add("invoices", request.insurer_id, *values)

    def enter_line(self, line):
        quantity = 1 if "quantity" in (line.omitted or ()) else line.quantity
        reject_if(line.appointment_id not in self.appointments, "INVALID")
        reject_if(line.procedure_id not in self.price_list, "INVALID")
        reject_if(quantity is not None and quantity < 1, "INVALID")
        self.put(
            "appointment_procedures", line.appointment_id, line.procedure_id, quantity
        )

    def delete_known(self, request):
        reject_if(request.appointment_id not in self.appointments, "NOT_FOUND")
        self.delete(request)

    def apply_log(self):
        """Replay the staff log's DML statements and return ``(action_id, outcome, new_id)`` for each."""
        dispatch_table = {
            ("INSERT", "invoice_items"): (self.admit, "billing"),
            ("INSERT", "appointment_procedures"): (self.enter_line, "billing"),
            ("INSERT", "invoices"): (self.open_invoice, "billing"),
            ("UPDATE", "invoices"): (self.settle, "billing"),
            ("UPDATE", "appointments"): (self.set_status, "front_desk"),
            ("DELETE", "appointments"): (self.delete_known, "admin"),
        }
        outcomes = []
        for action_id, action in self.staff_actions.items():
            if entry := dispatch_table.get((action.privilege, action.object_name)):
                handler, required_role = entry
                try:
                    reject_if(
                        {required_role, "admin"}.isdisjoint(action.user_roles or ()),
                        "DENIED",
                    )
                    outcomes.append((action_id, "APPLIED", handler(action)))
                except RequestRejected as rejection:
                    outcomes.append((action_id, str(rejection), None))
        return outcomes

    def close(self):
        self.run(self.book, self.booking_requests)
        self.run(self.bill, self.billing_requests)
        self.run(self.admit, self.statements("INSERT", "invoice_items"))
        self.run(self.delete, self.statements("DELETE", "appointments"))
        for invoice_id in self.invoices:
            self.resum(invoice_id)
